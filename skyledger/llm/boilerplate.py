"""What the notices and links of web pages say, by language, in small letters."""

# Wordings of notices and links.  A short line with one of them is boilerplate.
NOTICES = {
    "en": ("accept cookies", "all rights reserved", "click here", "cookie policy", "cookie settings", "enable javascript",
           "lorem ipsum", "log in", "privacy policy", "share this", "sign up", "subscribe to", "terms of service",
           "terms of use", "use cookies", "uses cookies"),
    "de": ("alle rechte vorbehalten", "artikel teilen", "cookies akzeptieren", "cookie-einstellungen",
           "datenschutzerklärung", "hier anmelden", "hier klicken", "javascript aktivieren", "jetzt registrieren",
           "newsletter abonnieren", "nutzungsbedingungen", "verwenden cookies", "verwendet cookies"),
    "fr": ("abonnez-vous", "accepter les cookies", "activer javascript", "cliquez ici", "conditions d'utilisation",
           "mentions légales", "partager cet article", "politique de confidentialité", "se connecter",
           "tous droits réservés", "utilise des cookies", "utilisons des cookies"),
    "es": ("aceptar cookies", "activar javascript", "aviso legal", "compartir este artículo", "condiciones de uso",
           "haga clic aquí", "haz clic aquí", "iniciar sesión", "política de cookies", "política de privacidad",
           "suscríbete", "todos los derechos reservados", "utiliza cookies", "utilizamos cookies"),
}
# Words about the page itself.  Beside a notice they make a longer line boilerplate too.
PAGE = {
    "en": ("browser", "newsletter", "our site", "our website", "this page", "this site", "this website"),
    "de": ("browser", "diese seite", "diese website", "dieser website", "newsletter", "unsere website"),
    "fr": ("ce site", "cette page", "navigateur", "newsletter", "notre site"),
    "es": ("boletín", "esta página", "este sitio", "navegador", "nuestro sitio", "nuestra web"),
}
